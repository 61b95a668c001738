"""Per-user engagement measures and per-user page counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.sources.storage import checkpoint_root

# Output name of each per-user page counter, and the page it counts (matched exactly).
COUNTERS = {
    "saved_settings": "Save Settings",
    "thumbs_up": "Thumbs Up",
    "num_advertisement": "Roll Advert",
    "thumbs_down": "Thumbs Down",
    "playlist_added": "Add to Playlist",
    "friend_added": "Add Friend",
    "errors_pages": "Error",
}
# The nine measures in feature order.
MEASURES = (
    "saved_settings",
    "num_songs",
    "thumbs_up",
    "num_advertisement",
    "thumbs_down",
    "playlist_added",
    "friend_added",
    "errors_pages",
    "songs_persession",
)
SONG_PAGE = "NextSong"


def user_features(
    df: DataFrame,
    counters: Mapping[str, str] = COUNTERS,
    require_all: bool = True,
    weight: str | None = None,
    songs_only: bool = False,
    user_col: str = "userId",
    session_col: str = "sessionId",
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """The nine engagement measures per non-null user, in one scan and two shuffles.

    Rows are first aggregated per (user, session), which also yields each session's
    song count, then per user.  Both levels aggregate partially on the map side, so a
    user who holds a large share of the log adds one partial row per task, not one
    per event.

    ``num_songs`` counts every row of the user (``songs_only=False``, the event
    preset) or only ``NextSong`` rows.  ``songs_persession`` is the mean song count of
    the user's sessions that have songs (a null session id is one session).
    ``weight`` names a per-row multiplicity column, e.g. oversampling copies.  With
    ``require_all`` only users with every counter at least 1 and a song are kept;
    otherwise missing counts are 0 and ``songs_persession`` is 0.0.  ``max_cols``
    are carried along as the user's maximum (e.g. the churn flag as a user label).
    """
    w = F.lit(1) if weight is None else F.col(weight)
    page = F.col("page")
    is_song = page == SONG_PAGE
    per_session = (
        df.where(F.col(user_col).isNotNull())
        .groupBy(user_col, session_col)
        .agg(
            *[F.sum(F.when(page == p, w).otherwise(0)).alias(name) for name, p in counters.items()],
            F.sum(F.when(is_song, w).otherwise(0) if songs_only else w).alias("num_songs"),
            F.sum(F.when(is_song, w).otherwise(0)).alias("_songs"),
            *[F.max(c).alias(c) for c in max_cols],
        )
    )
    per_user = per_session.groupBy(user_col).agg(
        *[F.sum(name).cast("bigint").alias(name) for name in list(counters) + ["num_songs"]],
        F.avg(F.when(F.col("_songs") > 0, F.col("_songs"))).alias("songs_persession"),
        *[F.max(c).alias(c) for c in max_cols],
    )
    if require_all:
        keep = F.col("songs_persession").isNotNull()
        for name in counters:
            keep = keep & (F.col(name) >= 1)
        per_user = per_user.where(keep)
    else:
        per_user = per_user.fillna({"songs_persession": 0.0})
    ordered = [m for m in MEASURES if m in set(counters) | {"num_songs", "songs_persession"}]
    extra = [c for c in counters if c not in ordered]
    return per_user.select(user_col, *ordered, *extra, *max_cols)


def page_counts(df: DataFrame, user_col: str = "userId") -> DataFrame:
    """Rows per (user, page) present, pages compared exactly, null a page of its own."""
    return (
        df.where(F.col(user_col).isNotNull())
        .groupBy(user_col, "page")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Largest per-user table that is broadcast to every task (about 100 bytes a row).
BROADCAST_USER_ROWS = 1_000_000


def attach_user_features(
    events: DataFrame,
    features: DataFrame,
    how: str = "inner",
    key: str = "userId",
    broadcast_rows: int = BROADCAST_USER_ROWS,
) -> DataFrame:
    """Attach each user's measures to every event of that user, in one equi-join.

    The per-user table grows with the number of users, so its size is measured
    rather than assumed: it is checkpointed to the session's checkpoint folder
    (computed once, lineage cut) and counted.  Up to ``broadcast_rows`` users it is
    broadcast and the events are never shuffled.  Beyond that the join is a
    sort-merge join on the user key, never a broadcast of either side, and adaptive
    execution splits the partitions of users who hold a large share of the events.
    """
    checkpoint_root(features.sparkSession)
    stored = features.checkpoint(eager=True)
    if stored.count() <= broadcast_rows:
        return events.join(F.broadcast(stored), key, how)
    return events.join(stored.hint("merge"), key, how)

"""Compare a Spark job with its DuckDB statement, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

from tests.conftest import duck


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: repr(r))


_DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "BOOLEAN": "boolean",
    "DOUBLE[]": "array<double>",
}


def assert_matches_sql(spark, job, sql: str, tables_dir: str) -> None:
    got_df = job(spark, tables_dir)
    got = normalised(tuple(r) for r in got_df.collect())
    con = duck(tables_dir)
    want_rel = con.sql(sql)
    want = normalised(want_rel.fetchall())
    assert got_df.columns == list(want_rel.columns), (got_df.columns, want_rel.columns)
    want_types = [_DUCK_TO_SPARK.get(str(t), str(t)) for t in want_rel.types]
    got_types = [f.dataType.simpleString() for f in got_df.schema.fields]
    assert got_types == want_types, (got_types, want_types)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want

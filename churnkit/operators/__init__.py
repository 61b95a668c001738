"""``DataFrame -> DataFrame`` operators over the activity log and its derived tables."""

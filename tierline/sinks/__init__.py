"""Writers: files in any Spark format and catalog tables (replace, append, merge)."""

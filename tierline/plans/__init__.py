"""Named jobs and reports.  Every public function ``name(spark, data_dir)``
reads the input tables from ``data_dir`` (one ``<table>.parquet`` each) and
returns a DataFrame; jobs also write their tables."""

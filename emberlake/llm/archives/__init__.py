"""Web archives: `arc` and `warc` implement the record formats, and `convert` the Spark jobs."""

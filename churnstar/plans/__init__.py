"""Named jobs and reports.  Each public function takes ``(spark, folder)``, reads
the input tables of that folder and returns a DataFrame."""

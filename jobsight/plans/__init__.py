"""End-to-end jobs.  Each public function takes (spark, base_dir), reads the stored
tables under base_dir and returns the job's result DataFrame."""

"""Jobs and reports. Each public function takes (spark, base) where base is the
folder holding the landed tables, and returns a DataFrame."""

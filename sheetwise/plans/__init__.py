"""Composed jobs. Each public function takes a session and the folder holding the input
tables and returns a lazy DataFrame (jobs that must persist results write them first)."""

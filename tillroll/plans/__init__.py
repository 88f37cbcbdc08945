"""The warehouse jobs and reports."""

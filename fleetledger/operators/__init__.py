"""General-purpose operators that Spark either lacks or implements by sending an entire group to a single task."""

"""End-to-end jobs that read raw lines and write report tables and models to a directory."""

"""Star schema dimension and fact tables, and the jobs that load and maintain them."""

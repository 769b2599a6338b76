"""Read and write tables, reports and stores on any file system accessible to Spark."""

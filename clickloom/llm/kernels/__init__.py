"""Array kernels that tasks run on one bounded block of rows. Spark handles the partitioning."""

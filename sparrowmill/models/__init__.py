"""Small numeric kernels that run inside Spark tasks on data of bounded size."""

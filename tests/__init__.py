import os

# NumPy checks run while Spark is using every core, so extra BLAS threads only add contention.
os.environ.setdefault("OMP_NUM_THREADS", "1")

"""NumPy routines for fitting per-meter models inside Spark tasks.

MLlib trains one model per call, but a fleet needs one per meter. These routines let a task fit many small
models sequentially, using MLlib's default settings. The same algorithm is used regardless of a meter's data size:
classifiers train on a bounded number of rows, and the other models use aggregation `passes` over all rows.
"""

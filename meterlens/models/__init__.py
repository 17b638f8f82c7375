"""Model training and inference.

`clustering`, `detectors`, `forests` and `experiments` fit one model per meter, or per cluster of a
meter's days, for all meters in a single query plan. The `pooled_*` modules fit a single model to all
input rows using distributed training.
"""

"""AUC metrics for a small test set, matching the definitions in `meterlens.operators.quality`."""

import numpy as np


def compute_auc_metrics(
    labels: np.ndarray, scores: np.ndarray
) -> tuple[float, float] | tuple[None, None]:
    """Return the areas under the ROC and precision-recall curves, or `(None, None)` unless both classes are present."""
    if len(np.unique(labels)) < 2:
        return None, None
    _, threshold_index = np.unique(-scores, return_inverse=True)
    tp = np.bincount(threshold_index, labels).cumsum()
    predicted_positives = np.bincount(threshold_index).cumsum()
    fp = predicted_positives - tp
    precision = tp / predicted_positives
    recall = np.append(0, tp / tp[-1])
    fpr = np.append(0, fp / fp[-1])
    auroc = np.trapezoid(recall, fpr)
    auprc = np.trapezoid(np.append(precision[0], precision), recall)
    return min(auroc, 1.0), min(auprc, 1.0)

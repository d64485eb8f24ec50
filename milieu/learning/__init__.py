"""Machine learning jobs.

Prediction jobs train only on data before ``train_until``, evaluate on the holdout period after
it, and append their error metrics to the target's ``model_scores`` table.
"""

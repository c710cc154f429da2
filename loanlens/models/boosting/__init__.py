"""Gradient-boosted trees, trained and scored with MLlib's ``GBTClassifier``.

This package adds the functionality that credit models need:

- ``inputs``: learned split directions for missing values, and categoricals of any cardinality;
- ``settings``: hyperparameters under their conventional names;
- ``fitting``: training data that is encoded once and reused across fits;
- ``curves``: the AUC after each boosting round;
- ``stopping`` and ``sizing``: early stopping on the exact validation AUC, with few wasted rounds;
- ``trees``: a model that is saved together with its feature encoding;
- ``nodes``: the same model as a flat table.
"""

"""Models that impute missing source values and find matches missed by exact key joins.

Training jobs save their model and its holdout metrics under ``output_dir/model``.
When rerun with ``retrain=False``, they score the rows in ``data_dir`` with the saved model.

The ``data_split`` output column is ``train`` for training rows, ``test`` for holdout rows,
and ``predict`` for unlabeled rows.
"""

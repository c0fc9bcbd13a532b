"""Metrics and error analysis over a score log.

A score log has one row per flight and model: ``flight_id``, ``model_name``, ``split_name``, the label
``y_true`` and the predicted probability of delay ``y_prob``, which is null where scoring failed.
A registry has one row per released model: ``model_name`` and the decision ``threshold`` at or above which
it predicts a delay.
"""

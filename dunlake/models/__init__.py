"""Models trained on the portfolio's history with Spark and scored with column expressions.

To prevent target leakage, predictive models use payments, contacts and promises only up to the cut-off date, and
never use a debt's status, which reveals the outcome. Actual outcomes are returned alongside the predictions.

A job given a `model_path` trains only if no model is stored there yet. This allows a model to be trained once,
inspected as a table of weights, and then applied at later cut-off dates.
"""

"""Feature engineering steps that are fitted on one DataFrame and can be applied to any other.

Every step is an MLlib ``Estimator``, so a recipe is a ``pyspark.ml.Pipeline`` of steps. Fitting a step
produces a set of SQL expressions, so applying it requires no joins or Python UDFs, and a fitted pipeline
supports standard MLlib persistence.
"""

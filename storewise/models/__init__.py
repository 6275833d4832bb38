"""Spark ML jobs trained on the star schema.  Features are built with DataFrame
expressions and fitted with Spark ML pipelines, so training and scoring run
distributed; each job saves its fitted model and returns its scored rows."""

"""Return-risk modelling and purchase segmentation with ``pyspark.ml``."""

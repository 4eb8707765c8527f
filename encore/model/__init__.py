"""The renewal model: encoding, boosted trees, tuning and diagnostics, built on pyspark.ml."""

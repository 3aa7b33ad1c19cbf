"""Customer behaviour models, trained with Spark ML and used for batch scoring."""

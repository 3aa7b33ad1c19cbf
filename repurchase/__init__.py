"""Purchase-cycle analytics on Spark: from invoice lines to each customer's next purchase."""

__version__ = "0.1.0"

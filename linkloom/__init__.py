"""Link analysis for wikis on PySpark: from page dumps to link graphs, ranks and reports."""

__version__ = "0.1.0"

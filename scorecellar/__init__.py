"""Rating prediction and wine quality studies as Spark jobs."""

__version__ = "0.1.0"

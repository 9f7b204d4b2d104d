"""Column expressions used by the operators: all built-in Spark SQL, no UDFs,
except the Unicode station-name normaliser in :mod:`proxima.functions.text`."""

"""Generic DataFrame operators: latest rows, keys, slowly changing dimensions,
quality checks, profiling, tree walks and OLAP reports."""

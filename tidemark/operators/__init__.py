"""DataFrame -> DataFrame operators: lanes, conforming, versions, integrity checks, drift, reports."""

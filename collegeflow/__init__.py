"""collegeflow: Spark jobs over college admissions, applicant scores and world university rankings.

The package is organised the way the data flows:

* ``sources``   -- declared input schemas, file readers and writers, the shared work folder.
* ``functions`` -- column expressions (name cleaning, state normalisation, missing-value tests).
* ``operators`` -- DataFrame-in, DataFrame-out transformations (ranking, trends, matching, ...).
* ``plans``     -- named jobs over whole input tables, including the seven-dataset batch.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.

Every operator is lazy and built from Spark's own expressions, so Catalyst prunes columns,
pushes filters to the Parquet scan and picks join strategies.
"""

__version__ = "0.1.0"

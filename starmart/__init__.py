"""starmart: turn raw retail sources into a cleaned star schema and report on it.

The package is organised by role:

* ``starmart.functions`` - column rules (``Column -> Column``).
* ``starmart.operators`` - table rules (``DataFrame -> DataFrame``).
* ``starmart.sources``   - readers for the raw sources and the table sink.
* ``starmart.plans``     - the six star loads, the star build and the reports.
* ``starmart.streaming`` - continuous loading of order lines.
"""

__version__ = "0.1.0"

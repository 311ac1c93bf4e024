"""Credit-default analytics on Spark for company-year financial panels.

The package turns a raw panel of yearly company statements into a cleaned,
ratio-enriched panel, profiles it, encodes and scores features, fits a Cox
proportional-hazards model of default with its diagnostics, and compares it
with MLlib classifiers.  Every step is a DataFrame-in, DataFrame-out Spark job.

Sub-packages:

* ``sources``   -- typed reads of the panel, the raw delimited extract and
                   rating requests, with quarantine of unusable rows.
* ``functions`` -- column expressions (ratios, ages, label fixes, parsing).
* ``operators`` -- reusable DataFrame operators (filling, profiling, encoding,
                   survival models, concordance, oversampling, classifiers).
* ``plans``     -- end-to-end jobs, each a function ``(spark, data_dir)``.
* ``streaming`` -- incremental intake of statement files.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""rentwise: rental pricing analytics as Spark DataFrame jobs.

The library turns a raw rent roll and a table of scraped competitor listings into a
staged unit snapshot and a mart of the ten most comparable listings per unit, answers
portfolio, market and property questions over them, and suggests rents under
revenue, lease-up and balanced strategies.

Layout:

* ``rentwise.sources``   declared schemas, readers, source checks, atomic table publishing
* ``rentwise.functions`` column expressions (status rules, bed maps, demand curve, optimisers)
* ``rentwise.operators`` DataFrame-in / DataFrame-out building blocks (staging, mart, pricing)
* ``rentwise.plans``     the queries a user runs, each a function of ``(spark, data_dir)``
* ``rentwise.streaming`` Structured Streaming jobs over listing captures and pricing requests
"""

__version__ = "0.1.0"

"""The queries of the library, each a function of ``(spark, data_dir, **parameters)``.

Beside the modules lie reference SQL files (DuckDB dialect, over tables registered as
``rent_roll``, ``competition`` and ``pricing_requests``) that state independently what
some queries return; the tests compare the Spark results with them.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Reference SQL of ``name``; ``{other}`` placeholders expand to other reference queries."""
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda m: reference_sql(m.group(1)), text)

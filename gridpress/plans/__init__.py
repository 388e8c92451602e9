"""Jobs over folders of tables: each public job takes (spark, folder).

Reference SQL for a job, where its result can be stated in SQL, sits
beside the code as ``<job>.sql`` and is read with ``reference_sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text stored beside the jobs as ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

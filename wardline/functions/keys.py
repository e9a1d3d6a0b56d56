"""The stable admission key.

``admission_id`` is the lower-case hexadecimal SHA-256 of tenant, MRN and admit time
(rendered ``yyyy-MM-dd HH:mm:ss`` in UTC) joined by ``||``.  It depends only on cleansed
values, so it never changes between runs, and the same patient and time in two tenants give
different keys.  The hash is unsalted and two of its inputs are published: it is a join key,
not a de-identification.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def admission_id(tenant_id: Column, mrn: Column, admit_datetime: Column) -> Column:
    return F.sha2(
        F.concat_ws(KEY_SEPARATOR, tenant_id, mrn, F.date_format(admit_datetime, KEY_TIME_FORMAT)),
        256,
    )

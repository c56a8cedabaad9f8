"""Reference SQL statements that define the expected output of each job."""

import pyarrow as pa

from tests.helpers import query

# Free-text columns are excluded from the reference SQL and covered by other tests.
FREE_TEXT_COLUMNS = {
    "gap_summary": ["impute_note"],
    "qa_report": ["line"],
    "commentary_requests": ["user_prompt"],
}

"""Column expressions: parsing of stored text, status recoding and receptor classifiers."""

from cohortframe.functions.classify import lacks_subtype_info, receptor_group, subtype
from cohortframe.functions.names import display_to_name, qcol
from cohortframe.functions.parse import (
    epoch_seconds_ntz,
    parse_date_text,
    parse_participant_id,
)
from cohortframe.functions.recode import nullify_tokens, recode_status

__all__ = [
    "display_to_name",
    "epoch_seconds_ntz",
    "lacks_subtype_info",
    "nullify_tokens",
    "parse_date_text",
    "parse_participant_id",
    "qcol",
    "receptor_group",
    "recode_status",
    "subtype",
]

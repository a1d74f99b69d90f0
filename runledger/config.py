"""Vocabulary of the run logs and the default parameters of the jobs.

Every operator takes these as keyword arguments; the values here are only defaults.
"""

from __future__ import annotations

# The evaluator whose runs become evaluations, and the project it logs to.
EVALUATOR = "detailed_similarity_evaluator"
PROJECT = "evaluators"

# Experiments whose names start with this prefix are left out of ingest and of two reports.
EXCLUDED_PREFIX = "zendesk"

# Quality labels. An alias is rewritten to its canonical label on extraction.
QUALITY_ALIASES = {"copy_paste": "high_quality"}
GOOD_LABELS = ("high_quality",)
BAD_LABELS = ("low_quality",)
UGLY_LABELS = ("skipped", "unknown")
COUNTED_LABELS = GOOD_LABELS + BAD_LABELS + UGLY_LABELS

# Experiment type: first of these substrings found anywhere in the name.
EXPERIMENT_TYPES = ("implementation", "homeowner", "management")
# Experiment family: first of these prefixes the name starts with.
FAMILY_PREFIXES = ("management-pay", "homeowner-pay", "implementation")
# Naming pattern: first substring found, mapped to its label; names matching none are OTHER_PATTERN.
NAMING_PATTERNS = (
    ("zendesk-evaluation", "zendesk"),
    ("implementation-evaluation", "implementation"),
    ("homeowner-pay-evaluation", "homeowner"),
    ("management-pay-evaluation", "management"),
)
OTHER_PATTERN = "other"

# Shape of a date inside an experiment name, used for the display date of listings.
NAME_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The store that holds the live evaluations; other stores are older copies or backfills.
PRIMARY_STORE = "primary"
# Tie order between stores when several hold the same run with the same write time.
STORE_PRIORITY = ("primary", "merged", "backfill")

# Option offered by the ticket-type filter that turns the filter off.
ALL_TICKET_TYPES = "All"

# Status classes of the gap audit, and the verdicts they lead to (first match wins).
STATUS_NO_RUNS = "no_runs"
STATUS_NO_OUTPUTS = "no_outputs"
STATUS_NO_EXPERIMENTS = "no_experiments"
STATUS_PROCESSABLE = "processable"
RECOMMENDATIONS = (
    (STATUS_PROCESSABLE, "check_ingest"),
    (STATUS_NO_OUTPUTS, "wait_for_outputs"),
    (STATUS_NO_RUNS, "check_evaluator"),
)

# Listing sizes.
EXAMPLES_PER_PATTERN = 5
SAMPLES_PER_DATE = 5
RECENT_DATES = 10
RUNS_PER_DATE_CAP = 500

# Reports and loads cover this many days before their last day, which is today unless given.
REPORT_DAYS = 30
REFRESH_DAYS = 7
# The evaluator is out when it finishes nothing for so long.
OUTAGE_HOURS = 6

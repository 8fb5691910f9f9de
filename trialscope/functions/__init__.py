"""Column expressions with the null semantics the analyses need."""

from trialscope.functions.aggregates import (all_true, any_true, count_true, n_distinct,
                                             strict_mean, strict_sum)
from trialscope.functions.columns import (code_length, code_prefix, display_label, first_number,
                                          if_else, is_in, last_number, matches, norm_text,
                                          not_in, paste, percent, recode, truncating_divide,
                                          utc_date)

__all__ = ["is_in", "not_in", "if_else", "recode", "matches", "code_prefix", "code_length",
           "paste", "display_label", "first_number", "last_number", "truncating_divide",
           "percent", "norm_text", "utc_date", "strict_sum", "strict_mean", "any_true",
           "all_true", "count_true", "n_distinct"]

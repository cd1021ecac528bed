"""sheetwise: Spark jobs for messy monthly HR sheets and a tabular survival study.

The library ingests landed spreadsheet tables whose cells arrive as raw text, cleans
and validates them, decides meal-benefit eligibility per pay period, prices the
benefit with cent-exact 80/20 splits, profiles data quality, and runs a passenger
survival study (feature engineering, statistics and classifier comparison).

Everything is expressed as DataFrame plans so Catalyst can prune, push down and
pick join strategies; Python runs inside tasks only where a built-in cannot
express the semantics.
"""

__all__ = ["policy"]

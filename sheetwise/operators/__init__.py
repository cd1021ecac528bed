"""Table operators: quality checks, repairs, eligibility rules, payouts, profiling, features, statistics, models."""

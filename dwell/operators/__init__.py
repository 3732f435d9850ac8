"""DataFrame operators shared by the jobs: ordering within keys, global positions,
exact quantiles, mean-target lookups, regression metrics and change-log merging."""

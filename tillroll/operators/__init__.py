"""Table operators shared by the reports: bad-row policy, top-k, global ranks."""

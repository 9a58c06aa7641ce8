"""DataFrame operators: staging, marts, experiment evaluation, planning, KPIs and quality."""

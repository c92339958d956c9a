"""Warehouse plans: the detail, daily and analysis marts, reports, dashboard
series, quality suites and end-to-end refresh jobs."""

"""KPIs for the charts and the dashboard."""

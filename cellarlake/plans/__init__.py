"""Domain jobs: staging, warehouse build, loading, KPIs and analytics."""

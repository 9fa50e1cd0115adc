"""Statistical models of grades and study behaviour, fitted on the cluster."""

"""The jobs: staging, registries, marts, reports and audits."""

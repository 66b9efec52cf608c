"""Multi-step batch jobs: full refresh of the stored journal and batched upserts."""

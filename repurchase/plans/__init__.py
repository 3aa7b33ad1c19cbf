"""Multi-job pipelines in which each job reads the persisted output of the previous one."""

"""Readers and writers: export files, legacy cache dumps, snapshots and exports."""

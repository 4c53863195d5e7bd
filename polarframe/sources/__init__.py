"""Readers and writers: catalog records, granule arrays, profiles, listings and stores."""

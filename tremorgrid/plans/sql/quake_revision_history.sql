SELECT * FROM $distinct_versions

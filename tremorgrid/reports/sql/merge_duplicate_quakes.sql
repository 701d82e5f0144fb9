SELECT * FROM $duplicate_groups

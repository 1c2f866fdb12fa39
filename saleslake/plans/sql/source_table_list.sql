SELECT table_name FROM catalog_tables WHERE table_schema = 'public' AND table_type = 'BASE TABLE'

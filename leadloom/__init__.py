"""Revenue-funnel analytics on Apache Spark: from raw CRM and lead feeds to governed reports."""

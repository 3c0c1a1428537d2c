select distinct regional_office from executive_overview

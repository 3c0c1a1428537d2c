select account, lower(trim(sector, ' ')) as sector, $int(year_established) as year_established,
       $number(revenue) as revenue_musd, $int(employees) as employees, office_location,
       nullif(trim(subsidiary_of, ' '), '') as subsidiary_of
from crm_accounts

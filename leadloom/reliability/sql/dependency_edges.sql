select * from (select service, sli_name, unnest(dependencies) as target from service_dependencies) where target != ''

select product, series, $number(sales_price) as sales_price from crm_products

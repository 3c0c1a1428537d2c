select * exclude (audience) from audience_overview where audience = 'executive'
